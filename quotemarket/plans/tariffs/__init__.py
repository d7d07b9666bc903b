"""Jobs that infer competitor tariffs from crawled prices."""
