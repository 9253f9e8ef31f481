"""Writers for log folders and current-state tables.

Both commit by renaming a fully written folder into place, so readers see
a batch or a table version completely or not at all.
"""
