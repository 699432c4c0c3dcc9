"""starhouse: a Spark-native country-indicators warehouse.

Landed feeds (an XML geography document feed, a JSON indicator API and survey
CSV files) are staged, shredded, conformed into a star schema of six
dimensions and two facts, validated, published atomically and reported on.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
