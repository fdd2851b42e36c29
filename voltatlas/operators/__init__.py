"""DataFrame operators that Spark lacks, or whose built-in equivalents can't handle heavily skewed keys."""
