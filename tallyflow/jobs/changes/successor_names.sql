SELECT change_id, provincia, old_name, final_name, hops, merged FROM {{ followed_notices }}
