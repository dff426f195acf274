"""Column expressions shared by the analyses."""

from cohortlens.functions.columns import (
    Z_95,
    auc_grade,
    chi_square_tail,
    erfc,
    month_index,
    month_label,
    ratio_half_up,
    safe_ratio,
    split_label,
    student_t_two_sided,
    holdout_bucket,
    two_proportion_ztest,
)

__all__ = [
    "Z_95",
    "auc_grade",
    "chi_square_tail",
    "erfc",
    "month_index",
    "month_label",
    "ratio_half_up",
    "safe_ratio",
    "split_label",
    "student_t_two_sided",
    "holdout_bucket",
    "two_proportion_ztest",
]
