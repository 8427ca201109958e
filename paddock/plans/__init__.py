"""The motorsport timing model: typed raw tables, loaders, staging views, incremental marts, audits."""
