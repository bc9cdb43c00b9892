"""Reports on top of the warehouse: data quality, customers, finance, fraud and lending."""
