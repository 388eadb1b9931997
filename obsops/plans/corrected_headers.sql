-- uses: header_fix_state
SELECT obs, night, exposure_id, fileroot, header, n_fixes FROM header_fix_state
