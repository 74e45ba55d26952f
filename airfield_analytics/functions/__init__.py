"""Column functions: raw text normalization and case-insensitive matching."""

from airfield_analytics.functions.casefold import (
    case_fold,
    case_variants,
    fold_table,
    fold_text,
)
from airfield_analytics.functions.normalize import (
    as_text,
    blank_to_null,
    blanks_to_null,
    cast_numbers,
    decode_flags,
    is_blank,
    keyword_list,
    one_flag,
    parse_double,
    parse_long,
    split_keywords,
    yes_flag,
)

__all__ = [
    "as_text",
    "blank_to_null",
    "blanks_to_null",
    "case_fold",
    "case_variants",
    "cast_numbers",
    "decode_flags",
    "fold_table",
    "fold_text",
    "is_blank",
    "keyword_list",
    "one_flag",
    "parse_double",
    "parse_long",
    "split_keywords",
    "yes_flag",
]
