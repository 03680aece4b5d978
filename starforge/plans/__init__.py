"""The hospital-finance and occupational-wage warehouse: model, batch plans and named jobs."""
