"""DataFrame operators: validity rules, outlier stages, ordered per-key series
operations, as-of lookup and catalogue joins."""
