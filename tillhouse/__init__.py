"""A layered e-commerce data warehouse built from clickstream logs and a change data capture (CDC) feed."""
