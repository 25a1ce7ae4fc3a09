"""Tokenization and term extraction shared by documents, anchor text and queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.plans.compute import let

# Unicode letters and numbers. The leading ASCII range is only a fast path that usually avoids the category lookup.
WORD_CHARACTERS = r"a-z\p{L}\p{N}"
MAX_TERM_BYTES = 39
# Real terms are never empty, so the empty string can mark document-level entries in an index.
DOCUMENT_SENTINEL_TERM = ""


def is_document_entry() -> Column:
    return F.col("term") == DOCUMENT_SENTINEL_TERM


def tokenize(text: Column) -> Column:
    """Split lowercased text into maximal runs of letters and numbers, in order. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def is_term(run: Column) -> Column:
    """Return whether a token is short enough to index. Longer tokens are hashes or encoded data rather than words."""
    return F.octet_length(run) <= MAX_TERM_BYTES


def terms(text: Column) -> Column:
    """Return the terms of a text in order, including duplicates."""
    return F.filter(tokenize(text), is_term)


def distinct_terms(text: Column) -> Column:
    return F.array_distinct(terms(text))


def first_term_offset(text: Column, search_terms: Column) -> Column:
    """Return the zero-based code point offset of the first whole-word match of any of `search_terms` in `text`."""
    # Normalization must map characters one-to-one to preserve offsets. Only the dotted capital I expands when
    # lowercased, into a sequence that no term contains, so it can be replaced with any other non-term character.
    normalized_text = F.replace(
        F.regexp_replace(text, f"[^ {WORD_CHARACTERS}]", " "), F.lit("İ"), F.lit("_")
    )

    def pad(words: Column) -> Column:
        return F.concat(F.lit(" "), words, F.lit(" "))

    def find_first_match(words: Column) -> Column:
        return (
            F.array_min(
                F.array_remove(
                    F.transform(search_terms, lambda term: F.instr(words, pad(term))), 0
                )
            )
            - 1
        )

    return let(pad(F.lower(normalized_text)), find_first_match)
