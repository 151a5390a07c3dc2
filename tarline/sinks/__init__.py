"""Writers for country road files and for single-file reports."""
