"""Render spreadsheet rows as XML using Spark expressions."""

import math
from collections.abc import Mapping, Sequence
from itertools import chain
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from workhorizon.functions.columns import as_column, quoted
from workhorizon.sources import xlsx

# Maps each tab name to its column names.
Tabs = Mapping[str, Sequence[str]]

# Matches characters that are invalid in XML, and underscores that would start an _xHHHH_ escape.
_ESCAPE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-Fa-f]{4})"
_SPECIAL_CHAR_PATTERN = r"[\x00-\x1F_\x{FFFE}\x{FFFF}]"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def split_long_text_columns(df: DataFrame, tabs: Tabs) -> tuple[DataFrame, Tabs]:
    """Move text beyond the cell limit into columns ``NAME_2``, ``NAME_3``, ... appended to the tab."""
    text_columns = [
        name
        for name in _distinct_column_names(tabs)
        if isinstance(df.schema[name].dataType, StringType)
    ]
    max_bytes = F.greatest(
        F.lit(0), F.lit(0), *(F.octet_length(quoted(name)) for name in text_columns)
    )
    max_chunks = F.array(
        *(F.max(F.size(split_cell_text(as_column(name)))) for name in text_columns)
    )
    chunk_counts_df = (
        df.filter(max_bytes > xlsx.MAX_CELL_UNITS).groupBy("tab").agg(max_chunks)
    )
    columns = {}
    expanded_tabs = {tab: list(tab_columns) for tab, tab_columns in tabs.items()}
    for tab, counts in chunk_counts_df.collect():
        for name, count in zip(text_columns, counts):
            for index in range(1, count if name in tabs[tab] else 0):
                overflow_name = f"{name}_{index + 1}"
                chunks = split_cell_text(as_column(name))
                if overflow_name in df.columns:
                    raise ValueError(
                        f"{name} cannot continue in {overflow_name}, which is taken"
                    )
                columns |= {name: chunks[0], overflow_name: F.get(chunks, index)}
                expanded_tabs[tab].append(overflow_name)
    return df.withColumns(columns), expanded_tabs


def split_cell_text(text: Column) -> Column:
    """Split text into cell-sized chunks without breaking UTF-16 surrogate pairs."""
    max_bytes = 2 * xlsx.MAX_CELL_UNITS

    def take_chunk(acc: Column, _: Column) -> Column:
        remaining = acc["rest"]
        ends_in_high_surrogate = F.hex(
            F.substring(remaining, max_bytes - 1, 1)
        ).between("D8", "DB")
        size = F.when(ends_in_high_surrogate, max_bytes - 2).otherwise(max_bytes)
        chunks = F.array_append(
            acc["pieces"], F.decode(F.substring(remaining, 1, size), "UTF-16BE")
        )
        return F.struct(
            chunks.alias("pieces"), F.substr(remaining, size + 1).alias("rest")
        )

    initial = F.struct(F.array(), F.encode(text, "UTF-16BE"))
    initial = initial.cast("struct<pieces: array<string>, rest: binary>")
    steps = F.sequence(
        F.lit(0), F.floor(F.octet_length(text) / (xlsx.MAX_CELL_UNITS - 1))
    )
    chunks = F.array_remove(F.aggregate(steps, initial, take_chunk)["pieces"], "")
    return F.when(F.octet_length(text) > xlsx.MAX_CELL_UNITS, chunks).otherwise(
        F.array(text)
    )


def add_row_markup(df: DataFrame, tabs: Tabs) -> DataFrame:
    """Add each row's XML as ``_markup``, using its row number ``_line`` and tab index ``_tab``.

    Each column is rendered once, and cells are then selected by the row's tab. Array functions are
    interpreted rather than code-generated, so they are only applied to strings that need escaping.
    """
    content_columns = {
        name: f"_content_{index}"
        for index, name in enumerate(_distinct_column_names(tabs))
    }
    rendered = {
        alias: _render_cell_content(df, name) for name, alias in content_columns.items()
    }

    def render_cell(index: int) -> Column:
        name_by_tab = [
            columns[index] if index < len(columns) else None
            for columns in tabs.values()
        ]
        names = [name for name in content_columns if name in name_by_tab]
        elt_indices = [
            None if name is None else names.index(name) + 1 for name in name_by_tab
        ]
        content = F.elt(
            F.lit(elt_indices)[F.col("_tab")],
            *(content_columns[name] for name in names),
        )
        return F.concat(
            F.lit(f'<c r="{xlsx.column_letters(index)}'), "_digits", content
        )

    cells = map(render_cell, range(max(map(len, tabs.values()))))
    markup = F.concat_ws(
        "", F.lit('<row r="'), "_digits", F.lit('">'), *cells, F.lit("</row>")
    )
    return (
        df.withColumns({**rendered, "_digits": F.col("_line").cast("string")})
        .withColumn("_markup", markup.cast("binary"))
        .drop(*rendered, "_digits")
    )


def render_header_markup(columns: Sequence[str]) -> bytes:
    cells = "".join(
        f'<c r="{xlsx.column_letters(index)}1" t="inlineStr"><is><t>{escape(name)}</t></is></c>'
        for index, name in enumerate(columns)
    )
    return f'<row r="1">{cells}</row>'.encode()


def _distinct_column_names(tabs: Tabs) -> list[str]:
    return list(dict.fromkeys(chain(*tabs.values())))


def _render_cell_content(df: DataFrame, name: str) -> Column:
    """Render the XML after a cell reference. Nulls stay null; NaN and infinity become ``#NUM!``."""
    value = as_column(name)
    text = as_column(name).cast("string")
    if isinstance(df.schema[name].dataType, NumericType):
        is_finite = F.abs(value.cast("double")) < math.inf
        number_markup = F.concat(F.lit('"><v>'), text, F.lit("</v></c>"))
        return F.when(is_finite, number_markup).when(
            ~is_finite, '" t="e"><v>#NUM!</v></c>'
        )
    escaped = text
    for character, entity in _XML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    escaped = F.when(
        text.rlike(_SPECIAL_CHAR_PATTERN), _escape_special_chars(escaped)
    ).otherwise(escaped)
    return F.concat(F.lit('" t="inlineStr"><is><t>'), escaped, F.lit("</t></is></c>"))


def _escape_special_chars(markup: Column) -> Column:
    """Escape invalid XML characters as ``_xHHHH_`` and protect carriage returns from normalization."""

    def escape_first_char(chunk: Column) -> Column:
        hex_code = F.hex(F.encode(F.substring(chunk, 1, 1), "UTF-16BE"))
        escaped = F.concat(F.lit("_x"), hex_code, F.lit("_"), F.substr(chunk, F.lit(2)))
        return F.when(chunk.rlike(f"^(?:{_ESCAPE_PATTERN})"), escaped).otherwise(chunk)

    chunks = F.transform(F.split(markup, f"(?={_ESCAPE_PATTERN})"), escape_first_char)
    return F.replace(F.concat_ws("", chunks), F.lit("\r"), F.lit("&#13;"))
