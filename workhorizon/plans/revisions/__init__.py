"""Batch jobs that apply the revision feed to stored employment tables."""
