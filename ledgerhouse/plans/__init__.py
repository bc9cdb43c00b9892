"""The warehouse: seven staging views, three fact tables, three marts, and the jobs that maintain them."""
