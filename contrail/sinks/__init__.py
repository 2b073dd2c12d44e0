"""Writers of the lake: processed Parquet tables and the raw landing zone."""

__all__ = [
]
