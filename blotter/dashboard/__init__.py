"""Dashboard queries: facet filters, KPIs and charts, exports, the SQL console and the update log."""
