"""Reading tables, resolving current loans and latest scores, portfolio columns, model store."""
