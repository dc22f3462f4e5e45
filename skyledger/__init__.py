"""skyledger: a Spark warehouse for flight operations and airport weather.

Raw flight records, an airport directory and hourly station weather are
landed unchanged, cleaned and deduplicated, modelled as a flight fact, a keyed
airport dimension and a versioned weather history, and turned into marts and
analyses of traffic, delays, cancellation causes, seasonality, routes and
weather risk.  Every step is a DataFrame -> DataFrame function built from
Spark built-in expressions; I/O stays at the edges.
"""

STUDY_AIRPORTS = ("AVL", "FAY", "BIS", "GFK")
