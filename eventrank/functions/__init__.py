"""Column expressions: vertex ids, edge labels, archive names, dates in file names."""

from eventrank.functions.scalars import (
    archive_name,
    display_rank,
    edge_relation,
    file_date_of_path,
    is_clean_country,
    strip_one_cr,
    vertex_id,
    yyyymmdd_to_date,
)

__all__ = [
    "archive_name",
    "display_rank",
    "edge_relation",
    "file_date_of_path",
    "is_clean_country",
    "strip_one_cr",
    "vertex_id",
    "yyyymmdd_to_date",
]
