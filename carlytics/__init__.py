"""carlytics: Spark jobs for used-car marketplace listings.

The package cleans raw scraped listings, profiles their quality, summarises
prices and years per make and model, reports time on market and description
words per city, year and price band, and keeps these results current over
streams of arriving listings and price events. Every job is a DataFrame
transformation or a Structured Streaming query; the caller owns the session.
"""

__version__ = "0.1.0"
