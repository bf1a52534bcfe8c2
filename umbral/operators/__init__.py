"""DataFrame-to-DataFrame operators: the classification rules, audit views, reports,
data-quality profiles, delivered-file validation and history analyses."""
