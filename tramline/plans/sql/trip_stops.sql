-- with typed tables
SELECT st.feed_path, st.trip_id, st.stop_sequence, st.stop_id, s.stop_name, s.stop_lat, s.stop_lon
FROM typed_stop_times st JOIN typed_stops s ON s.feed_path = st.feed_path AND s.stop_id = st.stop_id
