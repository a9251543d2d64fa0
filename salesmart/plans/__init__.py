"""Layered refresh and merge jobs: bronze, silver and gold tables kept in a ``Lakehouse``."""
