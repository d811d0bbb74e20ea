"""Scalar column functions."""

from ledgerloom.functions.scalars import (
    calendar_year,
    closing_date,
    fiscal_year,
    is_finite,
    is_valid_closing_date,
    months_late,
    pad_siren,
    plain_number,
    rank_in,
    ratio,
    round_half_even,
    row_digest,
    slot_amount,
)

__all__ = [
    "calendar_year",
    "closing_date",
    "fiscal_year",
    "is_finite",
    "is_valid_closing_date",
    "months_late",
    "pad_siren",
    "plain_number",
    "rank_in",
    "ratio",
    "round_half_even",
    "row_digest",
    "slot_amount",
]
