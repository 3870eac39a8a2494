"""DuckDB reference queries for the expected output of the image jobs."""

FLATTEN_RESCALE = """
    SELECT sample_id, [(pixel / 255)::FLOAT FOR pixel IN flatten(pixels)] AS features, class_label
    FROM labeled_grids"""
