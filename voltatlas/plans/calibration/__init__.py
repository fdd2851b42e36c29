"""Model run evaluation on holdout scores: regression errors and high-adoption cut-offs."""
