fields[list_position(names, $1)]
