"""Archive, explore and analyse the readings of an air-sensor network with Spark."""

__version__ = "0.1.0"
