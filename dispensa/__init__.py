"""PySpark warehouse for a wholesale drug distributor: history capture, temporal
dimensions, order-to-cash, web-shop, campaign, credit and warehouse models."""
