"""chronoframe: event-time analytics on Spark DataFrames.

The library is a set of ``DataFrame -> DataFrame`` operators (windows, running
aggregates, lateness, joins over time, top-N, patterns, changelogs) plus ready
jobs over shop, advertising, payment, sensor, auction, message-topic and text
feeds.  Everything is expressed with Spark SQL / DataFrame operators so that
Catalyst plans the work; Python code runs inside tasks only where no built-in
expression covers the semantics.
"""

__version__ = "0.1.0"
