FROM {{dim_insurer}} WHERE {{insurer_fits()}}
