"""Banking data lake on Spark: topics to bronze, silver, an SCD Type 2 dimension and gold."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
