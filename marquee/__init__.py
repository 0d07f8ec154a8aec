"""marquee: Spark-native analytics for a movie-community site, its shop and a housing feed.

Every job is a composition of DataFrame operators that Catalyst plans and Spark
executes; nothing is collected to the driver except single scalars and fitted models.

Layout:
    sources    -- declared table schemas, file readers, stream sources
    functions  -- column expressions (parsing, exact rounding, genre masks)
    operators  -- reusable DataFrame -> DataFrame operators (ranking, pair statistics,
                  quality checks, sketches, models)
    plans      -- end-to-end jobs, one module per domain
    streaming  -- Structured Streaming jobs over the access log
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
