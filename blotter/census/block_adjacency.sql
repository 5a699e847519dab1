SELECT * FROM block_neighbours WHERE feature_id < neighbour_id
