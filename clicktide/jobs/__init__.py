"""Job entry points called by the CLI. Each job is a function that takes paths and parameters."""
