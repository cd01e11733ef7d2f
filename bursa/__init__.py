"""bursa: Spark-native analytics for Indonesian stock-market data.

Three families of jobs, all written as DataFrame transformations:

* prices   - daily, monthly and yearly mean OHLCV per ticker, packed into a
             series store that is refreshed by (ticker, interval) and looked up
             by request;
* filings  - cleaning of sparse XBRL filings, nine derived indicators and the
             statistics that profile them;
* news     - a rule-based who/what/when/where/why/how summary of Indonesian
             market articles, evaluated by the JVM regex engine.

Sub-packages: ``functions`` (Column builders), ``operators`` (DataFrame to
DataFrame), ``sources`` (readers and writers), ``plans`` (end-to-end jobs
that take a session and a folder of tables) and ``streaming`` (incremental
versions of the jobs).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
