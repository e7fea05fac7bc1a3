"""Writers: versioned folders, published branch trees, tables, feeds and external receivers."""
