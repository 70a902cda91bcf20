"""skyledger: a Spark-native warehouse for flight cancellations and airport weather.

Raw airport, flight-report and station-weather inputs are landed, cleaned,
staged with re-runnable keyed upserts, modelled into facts and validity
intervals, and joined into marts that relate each cancellation to the weather
at its airport. Everything is expressed as DataFrame plans so Catalyst and AQE
choose the physical strategy.
"""

__version__ = "0.1.0"
