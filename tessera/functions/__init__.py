"""Column expressions used across the jobs."""

from tessera.functions.hashing import fraction_cut, seeded_u32
from tessera.functions.numeric import accounting_amount, is_half_step, round_half_even, safe_div
from tessera.functions.text import (
    NO_YEAR,
    norm_name,
    release_year,
    split_part,
    strip_space,
    tag_set,
    tokens,
)
from tessera.functions.timefmt import (
    epoch_to_utc_ntz,
    parse_date,
    parse_ntz,
    parse_ntz_any,
    seconds_between,
    utc_date,
)
from tessera.functions.urls import percent_decode

__all__ = [
    "NO_YEAR",
    "accounting_amount",
    "epoch_to_utc_ntz",
    "fraction_cut",
    "is_half_step",
    "norm_name",
    "parse_date",
    "parse_ntz",
    "parse_ntz_any",
    "percent_decode",
    "release_year",
    "round_half_even",
    "safe_div",
    "seconds_between",
    "seeded_u32",
    "split_part",
    "strip_space",
    "tag_set",
    "tokens",
    "utc_date",
]
