"""DataFrame -> DataFrame steps of the crawl, load and change jobs."""
