"""Reusable DataFrame operators."""

from capsheet.operators.rows import collapse_traded, first_rows, TRADE_SUMMARY
from capsheet.operators.ranking import top_k
from capsheet.operators.joins import salted_join

__all__ = ["first_rows", "TRADE_SUMMARY", "top_k", "salted_join"]
