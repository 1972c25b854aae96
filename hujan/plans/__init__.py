"""Jobs with side effects and plan-level helpers: store, loads, views, join sizing, ordering."""
