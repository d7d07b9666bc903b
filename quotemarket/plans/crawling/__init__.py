"""Jobs that choose what to crawl next."""
