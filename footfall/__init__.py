"""Web traffic analytics on Spark: access logs and user actions, from files, topics or sockets."""

__version__ = "0.2.0"
