"""CLI package: `main` parses arguments, `menus` defines choices, `commands` holds the handlers."""
