"""Change detection across years: diffs, validity periods, renames and mergers."""
