list_sum(list_transform(point, lambda x, place: (x - centre[place]) * (x - centre[place])))::BIGINT
