"""sparklens: DataFrame operators and jobs for small analytics workloads, built on Spark.

The package covers people and order tables, weather readings, book text, movie
ratings (popularity, co-rating similarity, matrix factorisation), a co-appearance
graph (degrees, breadth-first search), web access logs (batch and streaming) and
regression models.  Every operator takes and returns Spark DataFrames; nothing
that grows with the data is collected to the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
