"""Brute-force reference implementations of the corpus operators, in plain Python."""

import hashlib
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sliding_windows(sequence, width):
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def contamination(docs, items, width=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokenize(text):
            for ngram in sliding_windows(item_tokens, min(width, len(item_tokens))):
                ngram_index[ngram].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        hit_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    hit_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, hit_ids))))
        yield doc_id, len(tokens), len(hit_positions), len(hit_ids), digest, 20 * len(
            hit_positions
        ) >= len(tokens) > 0


def simhash_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_near_duplicates(docs):
    fingerprints = [(doc_id, simhash_fingerprint(text)) for doc_id, text in docs]
    ids_by_fingerprint = defaultdict(set)
    for doc_id, fingerprint in fingerprints:
        ids_by_fingerprint[fingerprint] |= {doc_id} - {None}
    components = connected_components(
        ids_by_fingerprint, find_hamming_pairs(ids_by_fingerprint, 2)
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = (
            other_id
            for node in components[fingerprint]
            for other_id in ids_by_fingerprint[node]
        )
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def compute_quality_score(text, weights, transitions):
    """Featurize each line, run forward-backward, and return the length-weighted mean marginal."""
    lines = (text or "").split("\n")
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,;:'\"()-",
        "!?",
    ]
    char_classes += ["|/\\_=~", "#$%&*+<>@[]^`{}"]
    trigram_counts = Counter(trigrams := sliding_windows(words(text), 3))
    ends_dup_trigram = iter(
        [False, False, *(trigram_counts[trigram] > 1 for trigram in trigrams)]
    )

    def extract_features(line):
        tokens, counts = words(line), Counter(words(line))
        (
            short_ratio,
            adjacent_dup_ratio,
            dup_word_ratio,
            dup_trigram_ratio,
            mean_word_bytes,
        ) = (
            sum(values) / max(len(tokens), 1)
            for values in (
                [len(word.encode()) <= 3 for word in tokens],
                [a == b for a, b in zip(tokens, tokens[1:])],
                [counts[word] > 1 for word in tokens],
                [next(ends_dup_trigram) for _ in tokens],
                [len(word.encode()) for word in tokens],
            )
        )
        char_features = [
            math.sqrt(sum(map(line.count, chars)) / max(len(line), 1))
            for chars in char_classes
        ]
        log_sizes = (
            math.log1p(min(mean_word_bytes, 50)) / 2,
            math.log1p(min(len(tokens), 200)) / 5,
        )
        return [
            *char_features,
            short_ratio,
            adjacent_dup_ratio,
            dup_word_ratio,
            dup_trigram_ratio,
            *log_sizes,
            not tokens,
        ]

    def pass_messages(odds, transition_matrix):
        message = 1
        for line_odds in odds:
            yield message
            bad, good = (
                math.exp(a) + message * line_odds * math.exp(b)
                for a, b in zip(*transition_matrix)
            )
            message = good / bad

    features = [extract_features(line) for line in lines]
    contexts = zip(features, features[:1] + features, features[1:] + features[-1:])
    odds = [math.exp(math.sumprod(weights, [1, *a, *b, *c])) for a, b, c in contexts]
    backward = list(pass_messages(odds[::-1], list(zip(*transitions))))[::-1]
    marginal_odds = map(
        math.prod, zip(pass_messages(odds, transitions), odds, backward)
    )
    lengths = [len(line) + 1 for line in lines]
    return math.sumprod(lengths, [x / (1 + x) for x in marginal_odds]) / sum(lengths)


def min_bin_count(sizes, capacity):
    """Return the minimum number of bins needed, using exhaustive search."""
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted([*bin_loads[:i], load + size, *bin_loads[i + 1 :]]))
            for bin_loads in states
            for i, load in enumerate([*bin_loads, 0])
            if load + size <= capacity
        }
    return min(map(len, states))


def compute_text_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := sliding_windows(tokens, 3))
    dup_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * len(dup_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(dup_positions),
        failed,
    )


def without_boilerplate(docs, max_share=0.05, min_pages=3):
    def trim(line):
        return line.strip(" \t\n\v\f\r")

    page_counts = Counter(host for _, host, _ in docs)
    line_counts = Counter(
        (host, line)
        for _, host, text in docs
        for line in set(map(trim, (text or "").split("\n")))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in line_counts.items()
        if line and count >= min_pages and count / page_counts[host] > max_share
    }
    for doc_id, host, text in docs:
        lines = [] if text is None else text.split("\n")
        clean_lines = [line for line in lines if (host, trim(line)) not in boilerplate]
        yield doc_id, host, len(lines), len(lines) - len(clean_lines), (
            "\n".join(clean_lines) if lines else None
        )


def tokenize_and_chunk(docs, tokenizer, capacity=4096):
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_idx, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def remove_duplicate_substrings(docs, width=50):
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in sliding_windows(words(text), width) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in docs:
        tokens, dup_positions = words(text), set()
        for start, ngram in enumerate(sliding_windows(tokens, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                dup_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in dup_positions
        )
        yield doc_id, len(tokens), len(dup_positions), deduped_text


def scan_generic_secrets(text, whole_match=False):
    assignment_pattern = (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    )
    rules = [
        ("assign", assignment_pattern + "([A-Za-z0-9+/_.=-]+)", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    group = 0 if whole_match else 1
    findings = sorted(
        (
            match.start(group),
            rule_idx,
            f"{rule_name}:{match.start(group)}:{match.end(group)}",
        )
        for rule_idx, (rule_name, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [
        sum(rule_idx == i for _, rule_idx, _ in findings) for i in range(len(rules))
    ]
    return *counts, sha256(",".join(span for _, _, span in findings))


def count_phrases(docs, max_words=4):
    """Count n-grams by (group, word tuple). The empty tuple holds the group's total word count."""
    counts = Counter()
    for group, text in docs:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            tokens = words(clause)
            counts[group, ()] += len(tokens)
            for width in range(1, max_words + 1):
                counts.update(
                    (group, ngram) for ngram in sliding_windows(tokens, width)
                )
    return counts


def rank_collocations(docs, min_count=30, top=2000):
    counts = count_phrases(docs)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (group, subphrase)
        for (group, phrase), phrase_count in candidates.items()
        for width in range(2, len(phrase))
        for subphrase in sliding_windows(phrase, width)
        if 100 * phrase_count >= 80 * counts[group, subphrase]
    }
    scored = defaultdict(list)
    for group, phrase in candidates.keys() - subsumed:
        count = counts[group, phrase]
        split_counts = [
            (counts[group, phrase[:k]], counts[group, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        weakest_split = min(
            split_counts, key=lambda split: 2_000_000 * count // sum(split)
        )
        score = 2_000_000 * count // sum(weakest_split)
        scored[group].append(
            (" ".join(phrase), count, *weakest_split, counts[group, ()], score)
        )
    for group, rows in scored.items():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((group, rank, *row) for rank, row in enumerate(rows[:top], 1))


def audit_filters(docs, good_ids, toxic_ids):
    """Apply every permutation of the five filters to (id, partition, text) rows."""

    def evaluate_filters(doc_id, text):
        tokens = words(text)
        same_text_ids = (
            i for i, _, t in docs if (t or "") == text and None not in (i, doc_id)
        )
        return {
            "A": len(tokens) < 100,
            "B": 100 * len(set(tokens)) < 80 * len(tokens),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(other_id < doc_id for other_id in same_text_ids),
        }

    partitions = defaultdict(list)
    for doc_id, partition, text in docs:
        partitions[partition].append((doc_id, evaluate_filters(doc_id, text or "")))
    for partition, rows in partitions.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = rows
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, fails in remaining if fails[name]]
                remaining = [row for row in remaining if not row[1][name]]
                fail_counts = [sum(fails.values()) for _, fails in rows if fails[name]]
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(fail_counts) - len(removed),
                    fail_counts.count(1),
                )
                steps.append(
                    (
                        name,
                        (partition, "".join(order), step, *counts, *removed_by_label),
                    )
                )
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)
