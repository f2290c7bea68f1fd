"""Column-level helpers: periods, text normalisation, safe arithmetic, sized joins."""
