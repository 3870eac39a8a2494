"""Jobs for road incident reports. Duplicate reports are counted once, and a null city forms its own group."""
