"""Operators for preparing text corpora: formatting, counting, deduplication,
filtering, decontamination, mixing and sharding of documents."""

from lacuna.session import ship_package

# Most operators run Python in tasks.
ship_package()
