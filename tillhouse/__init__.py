"""A retail warehouse on Apache Spark that builds customer history, order facts and marts from landed JSON files."""

__version__ = "0.1.0"
