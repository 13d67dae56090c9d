"""Column expressions shared by the plans."""

from starflow.functions.columns import (as_text, md5_hex, prefix_token,
                                        quarter_start, safe_ratio, sale_date)

__all__ = ["as_text", "md5_hex", "prefix_token", "quarter_start", "safe_ratio",
           "sale_date"]
