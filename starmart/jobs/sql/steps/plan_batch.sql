FROM {{dim_plan}} WHERE {{plan_fits()}}
