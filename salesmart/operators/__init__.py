"""Table operators: ``DataFrame -> DataFrame`` steps of the silver and gold layers and the reports."""
