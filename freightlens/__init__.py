"""freightlens: a Spark-native logistics analytics library.

Turns order, shipment, telemetry and weather extracts into a validated star
schema with versioned dimensions, and computes fulfilment KPIs, telemetry
aggregates, cold-chain alerts and demand-forecasting features.  Every
operator is a function from DataFrame to DataFrame so Catalyst plans the
whole job; the jobs in ``freightlens.plans`` wire operators to tables.
"""

__version__ = "0.1.0"
