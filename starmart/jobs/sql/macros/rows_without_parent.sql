SELECT count($3) FROM $1 ANTI JOIN $2 USING ($3)
