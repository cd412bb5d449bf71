"""lakestar: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a typed bronze layer, cleansed into
silver, and published as a gold star schema (customer and product dimensions
plus a sales fact).  Analyses, reports and data-quality checks run on top of
the star as ordinary DataFrame plans, so Catalyst and adaptive execution pick
the physical strategy.
"""

from lakestar.config import DEFAULT_AS_OF, RunSettings

__all__ = ["DEFAULT_AS_OF", "RunSettings"]
