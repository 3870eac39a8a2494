"""Jobs on monthly temperatures by climate zone. Duplicate rows are counted once, and NaN is treated as missing."""
