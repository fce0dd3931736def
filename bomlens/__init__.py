"""Detect new, rare and critical parts in bills of materials (BOMs) with Apache Spark.

Terminology:

line
    One row of a BOM workbook: a component, its material and a description.
pair
    A cleaned (component, material) key. Also called an item in association rule mining.
file
    All workbooks that share a base name. It is the unit of counting and, in rule mining, a basket.
history, delivery
    The previously loaded lines, and the incoming batch of lines that is compared against them.
"""

__version__ = "0.1.0"
