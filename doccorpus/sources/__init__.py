"""Sources and sinks: crawl tables, named-file export, the live OData reader."""
