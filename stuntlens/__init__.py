"""Spark-native analytics for child-nutrition monitoring reports.

Reports of weighed and measured children per village are cleaned, joined to target
populations, rolled up to health centres, subdistricts and regencies, joined to village
polygons and exported, all as DataFrame operators that run over many reports at once.
"""

__version__ = "0.1.0"
