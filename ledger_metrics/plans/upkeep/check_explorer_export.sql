FROM {{compare_with_explorer}}
