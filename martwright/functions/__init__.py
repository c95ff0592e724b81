"""Column expressions used across the mart."""

from martwright.functions.text import lower_trim, title_case
from martwright.functions.hashing import record_hash
from martwright.functions.money import gross_amount, promotion_discount, promotion_net

__all__ = ["lower_trim", "title_case", "record_hash", "gross_amount", "promotion_discount", "promotion_net"]
