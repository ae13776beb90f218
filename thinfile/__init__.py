"""Credit scoring on Apache Spark for borrowers who have no credit file."""

__version__ = "0.1.0"
