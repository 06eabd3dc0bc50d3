"""Jobs composed from the operators: the credit panel, its layers and reports."""
